-- A quarter of each class held out, and a shuffled order for both sides.
WITH drawn AS (
    SELECT booking_id, is_canceled, ('0x' || md5('0:' || booking_id)[1:8])::BIGINT / 4294967296 AS u
    FROM hotel_bookings WHERE is_canceled IS NOT NULL
), sides AS (
    SELECT *,
           if(row_number() OVER (PARTITION BY is_canceled ORDER BY u, booking_id)
              <= ceil(count(*) OVER (PARTITION BY is_canceled) / 4), 'valid', 'train') AS split
    FROM drawn
)
SELECT *, row_number() OVER (PARTITION BY split ORDER BY u, booking_id) - 1 AS shuffled_position
FROM sides
