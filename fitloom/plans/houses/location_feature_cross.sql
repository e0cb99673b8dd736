-- Standardised coordinates, their buckets and the hashed pair.
WITH scaled AS (
    SELECT house_id, trains,
           coalesce((latitude - avg(latitude) FILTER (trains) OVER ())
               / nullif(stddev_samp(latitude) FILTER (trains) OVER (), 0), 0) AS latitude_z,
           coalesce((longitude - avg(longitude) FILTER (trains) OVER ())
               / nullif(stddev_samp(longitude) FILTER (trains) OVER (), 0), 0) AS longitude_z
    FROM (SELECT *, dataset = 'train' AS trains FROM houses)
    WHERE isfinite(latitude) AND isfinite(longitude)
), limits AS (
    SELECT trunc(min(latitude_z)) AS low_lat, trunc(max(latitude_z)) AS high_lat,
           trunc(min(longitude_z)) AS low_lon, trunc(max(longitude_z)) AS high_lon
    FROM scaled WHERE trains
), bucketed AS (
    SELECT house_id, latitude_z, longitude_z,
           len([
               i FOR i IN range(((high_lat - low_lat) * 4)::INTEGER)
               IF low_lat + 0.3::DOUBLE * i < high_lat AND low_lat + 0.3::DOUBLE * i <= latitude_z
           ])::INTEGER AS lat_bucket,
           len([
               i FOR i IN range(((high_lon - low_lon) * 4)::INTEGER)
               IF low_lon + 0.3::DOUBLE * i < high_lon AND low_lon + 0.3::DOUBLE * i <= longitude_z
           ])::INTEGER AS lon_bucket
    FROM scaled, limits
)
SELECT *, (('0x' || md5(lat_bucket || ':' || lon_bucket)[1:8])::BIGINT % 100)::INTEGER AS cell
FROM bucketed
