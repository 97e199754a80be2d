-- uses: halved_status
SELECT * EXCLUDE (numbikesavailable, numdocksavailable)
FROM halved_status
WHERE load_run = 1 OR extracted_at > ALL (SELECT extracted_at FROM halved_status WHERE load_run = 1)
