-- uses: registrations
SELECT * EXCLUDE (source_line, is_change),
       CASE WHEN bool_and(is_change) OVER tail THEN 'inserted'
            WHEN bool_or(is_change) OVER tail THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM (SELECT *, coalesce(last_action_date >= DATE '2021-01-01', false) AS is_change
      FROM registrations WHERE n_number IS NOT NULL)
WINDOW tail AS (PARTITION BY n_number)
QUALIFY row_number() OVER (tail ORDER BY last_action_date DESC NULLS LAST, source_line DESC) = 1
