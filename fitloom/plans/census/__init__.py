"""Jobs for raw census files."""
