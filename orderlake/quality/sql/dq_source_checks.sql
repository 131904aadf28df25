-- uses: dq_not_null, dq_unique, dq_positive
SELECT * FROM dq_not_null UNION ALL SELECT * FROM dq_unique UNION ALL SELECT * FROM dq_positive
