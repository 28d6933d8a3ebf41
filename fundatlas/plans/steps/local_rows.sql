SELECT row_id, im, province, district, granularity FROM portfolio WHERE province <> 'NATIONWIDE'
