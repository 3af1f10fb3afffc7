SELECT nullif(replace(address.city, chr(10), ''), '') AS address_city,
       nullif(replace(address.street, chr(10), ''), '') AS address_street,
       regexp_replace(to_json(cost_centers_info.defaults)::VARCHAR, '"\w+":null,|,?"\w+":null', '', 'g')
           AS cost_centers_info_defaults,
       nullif(replace(first_name, chr(10), ''), '') AS first_name, id,
       nullif(replace(last_name, chr(10), ''), '') AS last_name,
       regexp_replace(to_json(managers)::VARCHAR, '"\w+":null,|,?"\w+":null', '', 'g') AS managers,
       nullif(replace(photo_href, chr(10), ''), '') AS photo_href
FROM employee_details
