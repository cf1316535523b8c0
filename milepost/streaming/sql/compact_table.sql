SELECT *, 1::BIGINT AS times_streamed FROM acidentes
