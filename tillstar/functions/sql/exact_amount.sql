(CASE WHEN isfinite(total_amount) THEN total_amount::DECIMAL(38, 4) END)
