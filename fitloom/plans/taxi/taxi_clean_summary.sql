-- Summary statistics of the plausible rides.
WITH rides AS (
    SELECT DISTINCT * FROM taxi_rides
    WHERE pickup_latitude > 40.7 AND pickup_latitude < 40.8
      AND dropoff_latitude > 40.7 AND dropoff_latitude < 40.8
      AND pickup_longitude > -74 AND pickup_longitude < -73.9
      AND dropoff_longitude > -74 AND dropoff_longitude < -73.9
      AND fare_amount > 0 AND isfinite(fare_amount)
), extended AS (
    SELECT *, abs(dropoff_longitude - pickup_longitude) AS abs_lon_change,
           abs(dropoff_latitude - pickup_latitude) AS abs_lat_change
    FROM rides
), cells AS (
    SELECT unnest([
               'pickup_longitude', 'pickup_latitude', 'dropoff_longitude',
               'dropoff_latitude', 'abs_lon_change', 'abs_lat_change', 'passenger_count',
               'fare_amount'
           ]) AS column_name,
           unnest([
               pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
               abs_lon_change, abs_lat_change, passenger_count, fare_amount
           ]::DOUBLE[]) AS cell
    FROM extended
)
SELECT column_name,
       count(cell) AS n, avg(cell) AS mean, stddev_samp(cell) AS std, min(cell) AS min_value,
       quantile_cont(cell, 0.25) AS q25, quantile_cont(cell, 0.5) AS q50,
       quantile_cont(cell, 0.75) AS q75, max(cell) AS max_value
FROM cells GROUP BY ALL
