SELECT *, (epoch_us(gap_end) - epoch_us(gap_begin)) // 1000 AS gap_ms FROM {{coverage_gaps}}
