"""Jobs for forum comments."""
