SELECT expense_id, date_raw,
    list_reduce(['Ene:Jan', 'Abr:Apr', 'Ago:Aug', 'Dic:Dec'],
        lambda text, pair: replace(text, pair[:3], pair[5:]), date_raw) AS date_english
FROM expenses_raw
