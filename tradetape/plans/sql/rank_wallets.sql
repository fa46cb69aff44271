SELECT *, row_number() OVER (ORDER BY roi_percentage DESC NULLS FIRST, wallet_address)
          AS sort_position
FROM ({{safe_percentage}})
