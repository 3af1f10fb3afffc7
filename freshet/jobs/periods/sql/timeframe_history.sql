SELECT * EXCLUDE (customers, ends_with_customer) FROM {{ running_totals }}
