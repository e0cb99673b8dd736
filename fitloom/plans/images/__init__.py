"""Jobs for the digit and vehicle image datasets."""
