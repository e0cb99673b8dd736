-- Standardised numbers and indicator slots, both fitted on training rows.
WITH months AS (
    SELECT monthname(make_date(2000, i, 1)) AS month_name, printf('%02d', i) AS month_no
    FROM range(1, 13) numbers(i)
), bookings AS (
    SELECT * REPLACE (month_no AS arrival_date_month),
           if(('0x' || md5('0:' || booking_id)[1:8])::BIGINT / 4294967296 < 0.25, 'valid', 'train')
               AS split
    FROM hotel_bookings LEFT JOIN months ON arrival_date_month = month_name
), number_cells AS (
    SELECT booking_id, split, unnest(range(14)) AS place,
           unnest([
               'lead_time', 'arrival_date_week_number', 'arrival_date_day_of_month',
               'stays_in_weekend_nights', 'stays_in_week_nights', 'adults', 'children',
               'babies', 'is_repeated_guest', 'previous_cancellations',
               'previous_bookings_not_canceled', 'required_car_parking_spaces',
               'total_of_special_requests', 'adr'
           ]) AS column_name,
           unnest([
               lead_time, arrival_date_week_number, arrival_date_day_of_month,
               stays_in_weekend_nights, stays_in_week_nights, adults, children, babies,
               is_repeated_guest, previous_cancellations, previous_bookings_not_canceled,
               required_car_parking_spaces, total_of_special_requests, adr
           ]::DOUBLE[]) AS cell
    FROM bookings
), text_cells AS (
    SELECT booking_id, split, unnest(range(8)) AS place,
           unnest([
               'hotel', 'arrival_date_month', 'meal', 'market_segment',
               'distribution_channel', 'reserved_room_type', 'deposit_type', 'customer_type'
           ]) AS column_name,
           unnest([
               hotel, arrival_date_month, meal, market_segment, distribution_channel,
               reserved_room_type, deposit_type, customer_type
           ]) AS cell
    FROM bookings
), scaled AS (
    SELECT booking_id, split, place,
           (x - avg(x) FILTER (split = 'train') OVER feature)
               / coalesce(nullif(stddev_pop(x) FILTER (split = 'train') OVER feature, 0), 1) AS z
    FROM (SELECT *, if(isfinite(cell), cell, 0) AS x FROM number_cells)
    WINDOW feature AS (PARTITION BY place)
), texts AS (
    SELECT *, coalesce(cell, 'NA') AS level FROM text_cells
), slots AS (
    SELECT place, level, (row_number() OVER (ORDER BY place, level) - 1)::INTEGER AS slot
    FROM texts WHERE split = 'train' GROUP BY place, level
), hot AS (
    SELECT booking_id, list(slot ORDER BY slot) AS hot_slots
    FROM texts JOIN slots USING (place, level) GROUP BY ALL
)
SELECT booking_id, split, numbers, coalesce(hot_slots, []) AS hot_slots,
       (SELECT count(*) FROM slots)::INTEGER AS n_slots
FROM (SELECT booking_id, split, list(z ORDER BY place) AS numbers FROM scaled GROUP BY ALL)
LEFT JOIN hot USING (booking_id)
