-- Counties whose 15 cells from 2021-05-15 to 2021-05-29 are all known and equal.
SELECT uid, province_state, admin2, CAST(d_2021_05_29 AS BIGINT) AS confirmed
FROM confirmed_us
WHERE d_2021_05_15 IS NOT NULL AND d_2021_05_16 IS NOT NULL AND d_2021_05_17 IS NOT NULL AND d_2021_05_18 IS NOT NULL
  AND d_2021_05_19 IS NOT NULL AND d_2021_05_20 IS NOT NULL AND d_2021_05_21 IS NOT NULL AND d_2021_05_22 IS NOT NULL
  AND d_2021_05_23 IS NOT NULL AND d_2021_05_24 IS NOT NULL AND d_2021_05_25 IS NOT NULL AND d_2021_05_26 IS NOT NULL
  AND d_2021_05_27 IS NOT NULL AND d_2021_05_28 IS NOT NULL AND d_2021_05_29 IS NOT NULL
  AND least(d_2021_05_15, d_2021_05_16, d_2021_05_17, d_2021_05_18, d_2021_05_19, d_2021_05_20, d_2021_05_21, d_2021_05_22,
            d_2021_05_23, d_2021_05_24, d_2021_05_25, d_2021_05_26, d_2021_05_27, d_2021_05_28, d_2021_05_29)
    = greatest(d_2021_05_15, d_2021_05_16, d_2021_05_17, d_2021_05_18, d_2021_05_19, d_2021_05_20, d_2021_05_21, d_2021_05_22,
            d_2021_05_23, d_2021_05_24, d_2021_05_25, d_2021_05_26, d_2021_05_27, d_2021_05_28, d_2021_05_29)
