SELECT uuid, id, name, category, stock FROM products WHERE stock < 10
