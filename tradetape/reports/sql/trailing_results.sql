-- Each wallet's PnL and ROI in the horizons before the as_of in the one-row relation "moment".
WITH sums AS (
    SELECT wallet_address, as_of, span,
           coalesce(sum(paid) FILTER (timestamp >= as_of - to_days(span)), 0) AS sol_bought,
           coalesce(sum(received) FILTER (timestamp >= as_of - to_days(span)), 0) AS sol_sold
    FROM (SELECT *, unnest([1, 7, 30]) AS span, (SELECT as_of FROM moment) AS as_of
          FROM ({{ledger_flows}}))
    GROUP BY wallet_address, as_of, span
),
results AS (SELECT *, round(sol_sold - sol_bought, 2) AS net, {{rounded_roi}} AS roi FROM sums)
SELECT wallet_address, as_of,
       max(net) FILTER (span = 1) AS pnl_1d, max(net) FILTER (span = 7) AS pnl_7d,
       max(net) FILTER (span = 30) AS pnl_30d,
       max(roi) FILTER (span = 1) AS roi_1d, max(roi) FILTER (span = 7) AS roi_7d,
       max(roi) FILTER (span = 30) AS roi_30d
FROM results GROUP BY ALL
