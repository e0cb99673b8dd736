"""Jobs for credit card applications."""
