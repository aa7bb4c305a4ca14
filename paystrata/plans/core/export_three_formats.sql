SELECT unnest(['csv', 'json', 'parquet']) AS file_format, payment_id, fecha,
    importe::DOUBLE AS importe, nombre, ciudad, descripcion
FROM archive_as_written
