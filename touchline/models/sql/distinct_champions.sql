SELECT count(*) AS champions FROM report_title_counts
