-- uses: discount_impact, revenue_by_country, session_type_summary, location_distribution, payment_history, next_session
SELECT report, row_count, ifnull(control, 0)::DECIMAL(28, 2) AS control_total
FROM (
    SELECT 'discount_impact', count(*), sum(net_revenue) FROM discount_impact
    UNION ALL SELECT 'revenue_by_country', count(*), sum(total_revenue) FROM revenue_by_country
    UNION ALL SELECT 'session_type_summary', count(*), sum(total_realized_revenue)
    FROM session_type_summary
    UNION ALL SELECT 'location_distribution', count(*), sum(total_sessions)::BIGINT
    FROM location_distribution
    UNION ALL SELECT 'payment_history', count(*), count(prev_payment_date) FROM payment_history
    UNION ALL SELECT 'next_session', count(*), sum(days_until_next_session)::BIGINT FROM next_session
) AS totals(report, row_count, control)
