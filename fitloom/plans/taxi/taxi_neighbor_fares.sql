-- The mean fare of the five nearest training rides, by comparing all pairs.
WITH rides AS (
    SELECT DISTINCT * FROM taxi_rides
    WHERE pickup_latitude > 40.7 AND pickup_latitude < 40.8
      AND dropoff_latitude > 40.7 AND dropoff_latitude < 40.8
      AND pickup_longitude > -74 AND pickup_longitude < -73.9
      AND dropoff_longitude > -74 AND dropoff_longitude < -73.9
      AND fare_amount > 0 AND isfinite(fare_amount)
), points AS MATERIALIZED (
    SELECT ride_id, fare_amount,
           [pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude] AS point,
           ('0x' || md5('0:' || ride_id)[1:8])::BIGINT / 4294967296 < 0.25 AS is_held_out
    FROM rides
), nearest AS (
    SELECT own.ride_id, own.fare_amount,
           min({
               'distance': round(list_distance(own.point, other.point) ** 2, 12),
               'id': other.ride_id,
               'fare': other.fare_amount
           }, 5) AS neighbors
    FROM points own JOIN points other ON own.is_held_out AND NOT other.is_held_out
    GROUP BY ALL
)
SELECT ride_id, fare_amount, [neighbor.id FOR neighbor IN neighbors] AS neighbor_ids,
       list_avg([neighbor.fare FOR neighbor IN neighbors]) AS predicted_fare
FROM nearest
