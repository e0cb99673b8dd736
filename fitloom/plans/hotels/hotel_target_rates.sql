-- The cancellation rate at every level of every text feature.
WITH cells AS (
    SELECT is_canceled, unnest([
               'hotel', 'arrival_date_month', 'meal', 'market_segment',
               'distribution_channel', 'reserved_room_type', 'deposit_type', 'customer_type'
           ]) AS column_name,
           unnest([
               hotel, arrival_date_month, meal, market_segment, distribution_channel,
               reserved_room_type, deposit_type, customer_type
           ]) AS cell
    FROM hotel_bookings WHERE is_canceled IN (0, 1)
)
SELECT column_name AS feature, cell AS category, count(*) AS n,
       sum(is_canceled)::BIGINT AS n_canceled, avg(is_canceled) AS rate
FROM cells WHERE cell IS NOT NULL GROUP BY ALL
