-- Each reading with the half of the id range that it lies in.
SELECT *, if(2 * id::HUGEINT <= min(id::HUGEINT) OVER () + max(id) OVER (), 1, 2) AS load_run
FROM station_status
