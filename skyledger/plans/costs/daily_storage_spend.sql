-- Thousandths of a terabyte are rounded in integers, as DuckDB divides decimals as doubles.
WITH sizes AS (
    SELECT usage_date,
           [0.001 * (sign(b) * ((abs(b::HUGEINT) * 1000 + (1::HUGEINT << 39)) >> 40))::BIGINT
            FOR b IN [storage_bytes, failsafe_bytes, stage_bytes]]::DECIMAL(18, 3)[] AS classes
    FROM storage_usage
), priced AS (
    SELECT usage_date, tb, [round(23 * size, 2)::DECIMAL(18, 2) FOR size IN tb] AS spend
    FROM (SELECT *, classes || [(classes[1] + classes[2] + classes[3])::DECIMAL(18, 3)] AS tb
          FROM sizes)
)
SELECT usage_date, tb[1] AS db_storage_tb, tb[2] AS failsafe_storage_tb, tb[3] AS stage_storage_tb,
       tb[4] AS total_storage_tb, spend[1] AS db_storage_spend, spend[2] AS failsafe_storage_spend,
       spend[3] AS stage_storage_spend, spend[4] AS storage_spend
FROM priced
