-- uses: read_holding_files
WITH applied AS (
    SELECT portfolio_id, upload_id FROM holding_files WHERE upload_id IN (SELECT upload_id FROM read_holding_files)
    QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY uploaded_at DESC, upload_id DESC) = 1),
lots AS (
    SELECT portfolio_id, ticker, shares, upload_id FROM read_holding_files SEMI JOIN applied USING (upload_id)
    UNION ALL
    SELECT portfolio_id, ticker, shares, NULL FROM holdings ANTI JOIN applied USING (portfolio_id))
SELECT portfolio_id, ticker, sum(shares) AS shares, count(*) AS n_lots, upload_id
FROM lots WHERE ticker IS NOT NULL AND isfinite(shares) GROUP BY ALL
