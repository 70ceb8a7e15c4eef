-- uses: track_points, registrations
SELECT aircraft_hex, day, point_count, name, cert_issue_date, expiration_date,
       CASE WHEN cert_issue_date IS NULL THEN 'none'
            WHEN expiration_date < day THEN 'expired' ELSE 'valid' END AS status
FROM (SELECT aircraft_hex, record_ts::DATE AS day, count(*) AS point_count
      FROM track_points GROUP BY ALL)
LEFT JOIN registrations ON aircraft_hex = upper(mode_s_hex_code) AND cert_issue_date <= day
QUALIFY row_number() OVER (PARTITION BY aircraft_hex, day
                           ORDER BY cert_issue_date DESC, source_line DESC) = 1
