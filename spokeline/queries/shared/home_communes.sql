-- uses: containing_communes
SELECT lon, lat, insee, nomcom, numdep
FROM containing_communes JOIN communes USING (insee)
QUALIFY insee = min(insee) OVER (PARTITION BY lon, lat)
