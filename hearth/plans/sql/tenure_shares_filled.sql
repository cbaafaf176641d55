-- Tenure shares with undefined shares replaced by the vintage's mean weighted by occupied units.
WITH s AS (
    SELECT ts.zip_code, ts.vintage, ts.p_own, ts.p_sf, st.t1 AS w
    FROM tenure_shares ts
    JOIN survey_table st ON ts.zip_code IS NOT DISTINCT FROM st.zip_code AND ts.vintage = st.vintage
), m AS (
    SELECT vintage,
           sum(w * p_own) FILTER (WHERE p_own IS NOT NULL AND w IS NOT NULL)
               / NULLIF(sum(w) FILTER (WHERE p_own IS NOT NULL AND w IS NOT NULL), 0) AS m_own,
           sum(w * p_sf) FILTER (WHERE p_sf IS NOT NULL AND w IS NOT NULL)
               / NULLIF(sum(w) FILTER (WHERE p_sf IS NOT NULL AND w IS NOT NULL), 0) AS m_sf
    FROM s GROUP BY vintage
)
SELECT s.zip_code, s.vintage, coalesce(s.p_own, m.m_own) AS p_own, coalesce(s.p_sf, m.m_sf) AS p_sf
FROM s LEFT JOIN m ON s.vintage = m.vintage
