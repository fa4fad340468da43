WITH stages AS (
    SELECT 'cleaned' AS stage, doc_no, email FROM clean_customers
    UNION ALL SELECT 'golden', doc_no, email FROM golden_customers
    UNION ALL SELECT 'target', doc_no, email FROM dst_customers
    UNION ALL SELECT unnest(['cleaned', 'golden', 'target']), NULL, NULL
),
counted AS (
    SELECT stage, field, count(cell) AS holders
    FROM (SELECT stage, unnest(['doc_no', 'email']) AS field, unnest([doc_no, email]) AS cell FROM stages)
    GROUP BY stage, field, cell
)
SELECT stage, field, sum(holders)::BIGINT AS filled_rows, count(*) FILTER (holders > 1) AS repeated_values,
    sum(if(holders > 1, holders, 0))::BIGINT AS repeated_rows
FROM counted GROUP BY stage, field
