"""Jobs for wine lab measurements and quality ratings."""
