(sign(sum(discount)) * (((abs(sum(discount)) * 2000)::HUGEINT + count(discount)) // nullif(2 * count(discount), 0))
    * 0.001)::DECIMAL(6, 3)
