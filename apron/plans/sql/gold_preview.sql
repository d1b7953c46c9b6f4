SELECT row_number() OVER (ORDER BY take_off_time DESC NULLS LAST, gold)::INT AS position, *
FROM gold
QUALIFY position <= 100
