WITH measured(dataset, row_count, total) AS (
    SELECT 'report_kpis', count(*), sum(total_goals) FROM report_kpis
    UNION ALL
    SELECT 'report_scorer_leaderboard', count(*), sum(goals_scored) FROM report_scorer_leaderboard
    UNION ALL
    SELECT 'report_title_counts', count(*), sum(titles) FROM report_title_counts
    UNION ALL
    SELECT 'report_attack_defence', count(*), sum(matches_played) FROM report_attack_defence
    UNION ALL
    SELECT 'report_host_goals', count(*), sum(goals) FROM report_host_goals
    UNION ALL
    SELECT 'report_winners_timeline', count(*), sum(winner_position) FROM report_winners_timeline
    UNION ALL
    SELECT 'report_listings', count(*), sum(sort_value) FROM report_listings)
SELECT dataset, row_count, coalesce(total, 0)::BIGINT AS control_total FROM measured
