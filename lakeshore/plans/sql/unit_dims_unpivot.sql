SELECT pk1, pk2, 'dim1' AS dim_name, dim1 AS dim_value FROM unit_dim WHERE active_status = 'Y'
UNION ALL
SELECT pk1, pk2, 'dim2' AS dim_name, dim2 AS dim_value FROM unit_dim WHERE active_status = 'Y'
UNION ALL
SELECT pk1, pk2, 'dim3' AS dim_name, dim3 AS dim_value FROM unit_dim WHERE active_status = 'Y'
UNION ALL
SELECT pk1, pk2, 'dim4' AS dim_name, dim4 AS dim_value FROM unit_dim WHERE active_status = 'Y'
