SELECT * FROM (VALUES
    (1::BIGINT, 'credit_card', 'Credit Card'),
    (2, 'boleto', 'Boleto Bancario'),
    (3, 'voucher', 'Voucher'),
    (4, 'debit_card', 'Debit Card'),
    (5, 'not_defined', 'Not Defined')
) AS members (payment_type_sk, payment_type, payment_type_description)
