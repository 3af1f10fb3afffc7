SELECT unnest(['jobs', 'invoice_items', 'estimates', 'calls', 'audit_trail', 'timesheets', 'projects', 'dispatch',
    'technician_performance']) AS report
