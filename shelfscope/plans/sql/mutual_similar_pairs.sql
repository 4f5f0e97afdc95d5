-- Unordered pairs of different products that list each other as similar.
SELECT DISTINCT a.asin AS asin_a, a.similar_asin AS asin_b
FROM product_similar a
JOIN product_similar b ON a.asin = b.similar_asin AND a.similar_asin = b.asin
WHERE a.asin < a.similar_asin
