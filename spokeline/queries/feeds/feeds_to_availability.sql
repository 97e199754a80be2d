-- uses: status_records information_records
WITH readings AS (
    SELECT station_id, extracted_at, num_bikes_available FROM status_records
    QUALIFY row_number() OVER (PARTITION BY station_id, extracted_at
                               ORDER BY doc_id DESC, record_index DESC) = 1
), descriptions AS (
    SELECT station_id, capacity, lon, lat, valid_from, valid_to, [0, id] AS precedence
    FROM stations_scd
    UNION ALL
    SELECT station_id, capacity, lon, lat, extracted_at, NULL, [1, epoch_us(extracted_at)]
    FROM information_records WHERE wins AND NOT is_replay
), described AS (
    SELECT r.*, capacity, lon, lat
    FROM readings r LEFT JOIN descriptions d
      ON d.station_id = r.station_id AND valid_from <= extracted_at
     AND extracted_at < coalesce(valid_to, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY r.station_id, extracted_at ORDER BY precedence DESC) = 1
), located AS (
    SELECT *, 0.0818191910428158::DOUBLE AS e, 0.7256077650532670::DOUBLE AS n,
           sin(radians(if(abs(lat) < 90, lat, NULL))) AS s,
           11754255.426096 * exp(-n * (atanh(s) - e * atanh(e * s))) AS rho,
           rho * sin(n * radians(lon - 3)) AS x, -rho * cos(n * radians(lon - 3)) AS y
    FROM described
)
SELECT a.station_id, a.extracted_at, a.num_bikes_available, a.capacity, a.lon, a.lat,
       coalesce(a.num_bikes_available::BIGINT * 10 < a.capacity, false) AS is_bike_critical,
       count(b.station_id) AS neighbor_station_count_500m,
       coalesce(sum(b.num_bikes_available), 0)::BIGINT AS neighbor_bikes_available_500m
FROM located a LEFT JOIN located b
  ON a.extracted_at = b.extracted_at AND a.station_id <> b.station_id
 AND (a.x - b.x) ^ 2 + (a.y - b.y) ^ 2 <= 500 ^ 2
GROUP BY ALL
