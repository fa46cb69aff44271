WITH aged AS (SELECT *, unnest(range(30))::INT AS age FROM ({{ledger_flows}})),
sums AS (
    SELECT wallet_address, timestamp::DATE + age AS report_date, span,
           coalesce(sum(paid) FILTER (age < span), 0) AS sol_bought,
           coalesce(sum(received) FILTER (age < span), 0) AS sol_sold
    FROM (SELECT *, unnest([1, 7, 30]) AS span FROM aged)
    GROUP BY wallet_address, report_date, span
),
results AS (SELECT *, round(sol_sold - sol_bought, 2) AS net, {{rounded_roi}} AS roi FROM sums)
SELECT wallet_address, report_date,
       max(net) FILTER (span = 1) AS pnl_1d, max(net) FILTER (span = 7) AS pnl_7d,
       max(net) FILTER (span = 30) AS pnl_30d,
       max(roi) FILTER (span = 1) AS roi_1d, max(roi) FILTER (span = 7) AS roi_7d,
       max(roi) FILTER (span = 30) AS roi_30d
FROM results WHERE report_date <= (SELECT max(timestamp)::DATE FROM wallet_transactions)
GROUP BY ALL
