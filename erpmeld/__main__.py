from erpmeld.cli import main

main()
