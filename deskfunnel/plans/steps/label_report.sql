SELECT *
FROM (${sort_report}) AS labelled(
    "Отдел", "ID Оператора", "Имя", "Фамилия", "Всего принято", "Апрув", "Апрув %", "Отказ", "Треш",
    "Кроссы", "Ср.чек", "Сумма за период", "Выкуп %", "Время в разговоре")
