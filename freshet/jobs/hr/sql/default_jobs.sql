-- The job in each employee's latest pay document.
SELECT employee_id AS id,
       CASE WHEN http_status = 200 AND json_type(try_cast(body AS JSON), '$.default_job.id') IN ('BIGINT', 'UBIGINT')
           THEN try_cast(try_cast(body AS JSON) ->> '$.default_job.id' AS BIGINT) END AS job_id
FROM hr_responses WHERE endpoint = 'pay_info'
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY fetched_at DESC, response_id DESC) = 1
