SELECT count(*) AS hosted, count(*) FILTER (host_won_their_wc = 'YES') AS won,
       won / nullif(hosted, 0) AS win_rate
FROM mart_host_performance
