-- Whether each exported review is about the product.
SELECT review_id, length(lower(text))::INT AS text_length,
    [
        stem FOR stem IN [
            'доставка', 'нова пошта', 'кур''єр', 'упаковк', 'сервіс', 'менеджер',
            'оплата', 'кредит', 'розстрочк', 'повернен', 'гаранті', 'обмін'
        ] IF contains(lower(text), stem)
    ][1] AS marker,
    marker IS NULL OR text_length >= 150 AS relevant
FROM export_raw_reviews
