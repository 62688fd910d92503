-- Each peril's unbroken spans of cover. A span opens at a start that no earlier segment reaches.
WITH live AS (
    SELECT * FROM peril_characteristics seg
    WHERE seg.issued_timestamp IS NOT NULL AND seg.replaced_timestamp IS NULL
      AND peril_locator IS NOT NULL AND start_timestamp < end_timestamp
),
openings AS (
    SELECT DISTINCT peril_locator, start_timestamp AS span_start
    FROM live this
    WHERE NOT EXISTS (
        SELECT 1 FROM live other
        WHERE other.peril_locator = this.peril_locator
          AND other.start_timestamp < this.start_timestamp AND other.end_timestamp >= this.start_timestamp)
),
spans AS (
    SELECT live.peril_locator, span_start, max(end_timestamp) AS span_end, count(*) AS segments,
           coalesce(sum(premium), 0)::DECIMAL(28,4) AS premium, sum(end_timestamp - start_timestamp) AS covered
    FROM live
    ASOF JOIN openings ON openings.peril_locator = live.peril_locator AND live.start_timestamp >= span_start
    GROUP BY ALL
)
SELECT * EXCLUDE (covered), (covered - (span_end - span_start))::BIGINT AS doubled_millis,
       span_start - lag(span_end) OVER (PARTITION BY peril_locator ORDER BY span_start) AS gap_before_millis
FROM spans
