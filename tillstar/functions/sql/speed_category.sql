CASE
    WHEN contains(delivery_time, '1') THEN 'Cepat'
    WHEN regexp_matches(delivery_time, '2|3') THEN 'Sedang'
    WHEN regexp_matches(lower(delivery_time), '4|5|minggu') THEN 'Lambat'
    ELSE 'Tidak Diketahui'
END
