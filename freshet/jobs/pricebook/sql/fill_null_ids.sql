SELECT id,
       if(coalesce(isnan(primary_vendor.id), true), 0, try_cast(trunc(primary_vendor.id) AS BIGINT))
           AS primary_vendor_id,
       if(coalesce(isnan(primary_vendor.vendor_id), true), 0, try_cast(trunc(primary_vendor.vendor_id) AS BIGINT))
           AS primary_vendor_vendor_id,
       primary_vendor.vendor_name AS primary_vendor_vendor_name
FROM materials
