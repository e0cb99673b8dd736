"""Jobs for hotel bookings."""
