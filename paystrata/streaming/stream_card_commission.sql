SELECT batch_start, tarjeta, (sum(importe) * 0.02)::DOUBLE AS commission FROM topic_as_written GROUP BY ALL
