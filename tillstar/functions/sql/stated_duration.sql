nullif(regexp_extract(delivery_time, '[0-9]+'), '')::DOUBLE
