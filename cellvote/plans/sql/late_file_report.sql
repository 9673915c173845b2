SELECT lab, CAST(date_trunc('month', timezone('UTC', written_at)) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS files,
       CAST(count_if(epoch_us(received_at) - epoch_us(written_at) > 86400000000) AS BIGINT) AS late,
       max(CASE WHEN epoch_us(received_at) - epoch_us(written_at) > 86400000000
                THEN (epoch_us(received_at) - epoch_us(written_at)) / 3.6e9 END) AS max_delay_hours
FROM source_files GROUP BY ALL
