SELECT request_id, action, r.customer_id,
       CASE WHEN action NOT IN ('ADD', 'EDIT', 'DELETE') THEN 'UNKNOWN_ACTION'
            ELSE coalesce(later.outcome, 'MISSING_ID') END AS outcome,
       if(later.outcome = 'APPLIED', earlier.state.account_number, NULL) AS old_account_number,
       if(later.outcome = 'APPLIED', later.state.account_number, NULL) AS new_account_number,
       if(later.outcome = 'APPLIED', earlier.state.territory_id, NULL) AS old_territory_id,
       if(later.outcome = 'APPLIED', later.state.territory_id, NULL) AS new_territory_id
FROM customer_forms r
LEFT JOIN customer_turns earlier ON earlier.customer_id = r.customer_id AND earlier.turn = r.turn - 1
LEFT JOIN customer_turns later ON later.customer_id = r.customer_id AND later.turn = r.turn
