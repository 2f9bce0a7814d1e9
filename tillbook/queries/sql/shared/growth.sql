(sign(amount - base) * sign(base)
    * ((abs(amount - base) * 2000000 + abs(base) * 100)::HUGEINT // nullif(abs(base) * 200, 0)::HUGEINT)
    * 0.01)::DECIMAL(19, 2)
