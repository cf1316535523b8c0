(floor(km * 0.1) * 10)::INTEGER AS km_start
