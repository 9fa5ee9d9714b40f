if(approved = 0, 0,
   sign(approved_total) * ((floor(2 * abs(approved_total))::HUGEINT + approved) // (2 * approved))
) / 100 AS avg_check
