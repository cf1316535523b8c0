-- The mean of mortos in four places, halves away from zero, in integer arithmetic.
((sign(sum(mortos)) * ((20000 * abs(sum(mortos)) + count(*)) // (2 * count(*))))::DECIMAL(18, 0) * 0.0001)::DECIMAL(14, 4)
