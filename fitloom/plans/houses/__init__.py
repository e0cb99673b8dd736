"""Jobs for house sales."""
