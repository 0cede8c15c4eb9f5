-- Through text, so that the amount as written is rounded half-up.
coalesce(sum(revenue::VARCHAR::DECIMAL(18, 2)), 0)::DECIMAL(18, 2)
