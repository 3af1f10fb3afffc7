SELECT cell['project_number'].as_text AS project_number, cell['project_name'].as_text AS project_name,
       cell['project_status'].as_text AS project_status, cell['job_id'].as_bigint AS job_id,
       cell['contract_value'].as_double AS contract_value, tenant_id, pulled_at AS _etl_update_datetime_utc
FROM {{ report_records }}
WHERE spec_name = 'projects' AND 'projects' NOT IN unfit_for
QUALIFY project_number IS NULL OR pulled_at = max(pulled_at) OVER (PARTITION BY tenant_id, project_number)
