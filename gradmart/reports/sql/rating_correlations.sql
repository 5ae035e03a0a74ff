WITH scores AS (
    SELECT id_alumni, id_waktu, item_sk, skor
    FROM fact_range_evaluasi JOIN dim_kuesioner ON item_sk = id_indikator_evaluasi
    WHERE jenis_skala = 'range' AND skor BETWEEN 1 AND 5
    QUALIFY id_range_evaluasi = max(id_range_evaluasi) OVER (PARTITION BY id_alumni, id_waktu, item_sk)
)
SELECT a.item_sk AS item_a, b.item_sk AS item_b, count(*) AS pairs,
       CASE WHEN min(a.skor) < max(a.skor) AND min(b.skor) < max(b.skor) THEN corr(a.skor, b.skor) END AS correlation
FROM scores a
JOIN scores b ON a.id_alumni = b.id_alumni AND a.id_waktu = b.id_waktu AND a.item_sk < b.item_sk
GROUP BY ALL
