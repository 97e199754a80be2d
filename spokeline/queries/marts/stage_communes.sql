SELECT nomcom, ifnull(c.n, 0) AS communes, ifnull(p.n, 0) AS population_rows,
       (c.n = 1 AND p.n = 1) IS TRUE AS is_one_to_one
FROM (SELECT nomcom, count(*) AS n FROM communes GROUP BY ALL) c
FULL JOIN (SELECT nomcom, count(*) AS n FROM commune_population GROUP BY ALL) p USING (nomcom)
WHERE nomcom IS NOT NULL
