"""Jobs for the taxi ride dataset."""
