"""Jobs for daily sales by store and product family."""
