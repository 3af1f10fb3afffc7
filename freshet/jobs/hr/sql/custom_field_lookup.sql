SELECT id, status, list_filter(custom_fields, lambda f: f.name = 'Technician Level')[1].value AS technician_level
FROM employees
