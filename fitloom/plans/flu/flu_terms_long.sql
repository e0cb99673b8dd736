-- One row per region, week and known series value.
UNPIVOT (SELECT DISTINCT * FROM flu_weeks)
ON COLUMNS(* EXCLUDE (region_id, week_start)) INTO NAME series_name VALUE amount
