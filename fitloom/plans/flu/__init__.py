"""Jobs for weekly doctor visits and search interest by region."""
